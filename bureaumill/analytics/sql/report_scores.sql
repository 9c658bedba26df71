SELECT report_no, arg_min(product_score, order_in_segment) AS score
FROM typed_bureau_score
GROUP BY ALL
