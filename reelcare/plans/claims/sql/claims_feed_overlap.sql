WITH ids AS (
    SELECT string_agg(DISTINCT feed, '+' ORDER BY feed) AS feeds,
        count(*) AS lines, count(DISTINCT plan_id) AS plans
    FROM claims
    GROUP BY claim_id
)
SELECT feeds, count(*) AS claim_count, sum(lines)::BIGINT AS row_count,
    count(*) FILTER (WHERE plans > 1) AS plan_conflicts
FROM ids
GROUP BY feeds
