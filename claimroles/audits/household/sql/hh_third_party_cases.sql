SELECT case_id, root_case_id, case_type
FROM case_records
WHERE lower(rtrim(record_kind, ' ')) = 'household_tp'
