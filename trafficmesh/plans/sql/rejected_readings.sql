SELECT *,
       CASE WHEN NOT coalesce(regexp_full_match(tag, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                              AND try_strptime(tag, '%d.%m.%Y') IS NOT NULL, FALSE) THEN 'bad_tag'
            ELSE 'bad_hour' END AS reason
FROM hourly_readings
WHERE NOT coalesce(regexp_full_match(tag, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                   AND try_strptime(tag, '%d.%m.%Y') IS NOT NULL, FALSE)
   OR NOT coalesce(stunde BETWEEN 0 AND 23, FALSE)
