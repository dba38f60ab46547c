-- uses: judged_claims
SELECT * EXCLUDE (verdict) FROM judged_claims WHERE verdict = 'accepted'
