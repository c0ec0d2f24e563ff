SELECT row_number() OVER (ORDER BY load_no, train_number, train_category NULLS FIRST,
    train_type NULLS FIRST, commuter_line_id NULLS FIRST)::INT AS train_id, *
FROM (
    SELECT train_number, train_category, train_type, commuter_line_id,
        min(if(logged, 1, 2)) AS load_no
    FROM typed_rows GROUP BY ALL)
