WITH records AS (SELECT *, lower(rtrim(record_kind, ' ')) AS kind FROM case_records),
paths AS (
    SELECT t.case_id, [
        t.root_case_id IN (SELECT root_case_id FROM claims
                           WHERE lower(trim(product, ' ')) = 'motor'),
        s.kind IS NOT NULL,
        s.tp_type_code IN (SELECT type_code FROM code_lists
                           WHERE lower(rtrim(list_name, ' ')) = 'tp_type'),
        t.case_id IN (SELECT case_id FROM records WHERE kind = 'case'),
        t.case_id IN (SELECT case_id FROM records
                      WHERE kind = 'status' AND lower(rtrim(current_flag, ' ')) = 'x'),
        false
    ] AS passed
    FROM motor_third_party_cases t
    LEFT JOIN records s ON s.case_id = t.case_id AND s.kind = 'summary'
    WHERE t.case_id IN (SELECT case_id FROM motor_vehicle_gaps WHERE problem = 'P1')
)
SELECT (1 + list_position(list_transform(passed, lambda step: step IS TRUE), false))::INT AS stage,
       count(DISTINCT case_id) AS cases
FROM paths
GROUP BY stage
