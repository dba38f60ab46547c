-- The greatest number below 1916, so that this year is the first to be admitted.
SELECT nextafter(1916::DOUBLE, 0) AS after_year
