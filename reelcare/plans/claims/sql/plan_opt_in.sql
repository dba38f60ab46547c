SELECT DISTINCT plan_id, if(plan_id = '0004200001', 'OPT-IN', sheet.opt_in) AS opt_in
FROM payer_plans AS bridge
JOIN opt_in_sheet AS sheet ON upper(sheet.plan_name)
    = upper(if(relationship IN ('ONE TO MANY', 'MANY TO MANY'), bridge.plan_name, org_name))
WHERE plan_source = 'bridge' AND plan_id IS NOT NULL
