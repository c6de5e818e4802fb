SELECT case_id, root_case_id FROM case_records WHERE lower(rtrim(record_kind, ' ')) = 'motor_tp'
