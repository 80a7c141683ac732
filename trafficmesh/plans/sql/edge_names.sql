SELECT u, v, key,
       CASE WHEN name IS NULL THEN NULL
            WHEN starts_with(name, '[') THEN array_to_string(list_sort(list_distinct(regexp_extract_all(name, '''([^'']*)''', 1))), ', ')
            ELSE name END AS name_road_segment
FROM graph_edges
