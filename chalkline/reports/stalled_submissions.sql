SELECT submission_id, created_by AS user_id, solution_id, entity_id, status,
    (DATE '2025-01-01' - make_timestamp(epoch_us(updated_at))::DATE)::INT AS idle_days
FROM observation_submissions draft
WHERE completed_date IS NULL AND created_by IS NOT NULL AND idle_days > 30
    AND NOT EXISTS (
        SELECT 1 FROM visits v
        WHERE v.created_by = draft.created_by AND v.solution_id = draft.solution_id
            AND v.entity_id = draft.entity_id AND v.completed_date >= draft.updated_at)
