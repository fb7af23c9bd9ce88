SELECT qid AS question_id, count(number) AS numeric_count, count(*) - count(number) AS other_count,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
    median(number) AS median_value, stddev_samp(number) AS stddev_value
FROM (
    SELECT qid,
        CASE WHEN regexp_full_match(plain, '-?[0-9]{1,15}(\.[0-9]+)?') THEN plain::DOUBLE END AS number
    FROM leaves
    WHERE completed_date IS NOT NULL AND qid != '' AND leaf.response_type IN ('number', 'slider'))
GROUP BY qid
