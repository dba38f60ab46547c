-- The claims that the monthly job works on.
SELECT * FROM claims
