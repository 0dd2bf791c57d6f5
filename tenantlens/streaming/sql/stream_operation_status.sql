SELECT deploy_id, operation_id, status, terminal, result_id, decided_at FROM deciding_polls
