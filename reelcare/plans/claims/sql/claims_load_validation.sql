-- uses: judged_claims
SELECT feed, verdict, count(*) AS row_count, count(DISTINCT claim_id) AS claim_count
FROM judged_claims
GROUP BY ALL
