-- uses: check_key_not_null, check_zero_code
SELECT * FROM check_key_not_null UNION ALL SELECT * FROM check_zero_code
