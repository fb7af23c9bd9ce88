SELECT *, quantile_cont(value, 0.25) OVER question AS lower_quartile,
    quantile_cont(value, 0.75) OVER question AS upper_quartile
FROM (
    SELECT source, submission_id, answer_no, instance_no, member_no, qid AS question_id,
        CASE WHEN regexp_full_match(plain, '-?[0-9]{1,15}(\.[0-9]+)?') THEN plain::DOUBLE END AS value
    FROM leaves
    WHERE completed_date IS NOT NULL AND qid != '' AND leaf.response_type IN ('number', 'slider'))
WINDOW question AS (PARTITION BY question_id)
QUALIFY value < lower_quartile - 3 * (upper_quartile - lower_quartile)
    OR value > upper_quartile + 3 * (upper_quartile - lower_quartile)
