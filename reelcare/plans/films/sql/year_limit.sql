-- Both film files admit the films that were released after this year.
SELECT 1970::DOUBLE AS after_year
