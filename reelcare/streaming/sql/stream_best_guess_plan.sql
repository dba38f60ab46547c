-- uses: most_claimed_plans
FROM most_claimed_plans
