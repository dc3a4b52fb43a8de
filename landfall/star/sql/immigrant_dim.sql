-- uses: immigrant_dim_all_origins
SELECT DISTINCT * EXCLUDE (country_code, origin_listed) FROM immigrant_dim_all_origins WHERE origin_listed
