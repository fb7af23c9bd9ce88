WITH active AS (
    SELECT user_id, date_trunc('month', make_timestamp(epoch_us(created_at)))::DATE AS month,
        min(month) OVER (PARTITION BY user_id) AS cohort_month
    FROM activities WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
cohorts AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM active GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_later,
    count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM active JOIN cohorts USING (cohort_month) GROUP BY cohort_month, month, cohort_size
