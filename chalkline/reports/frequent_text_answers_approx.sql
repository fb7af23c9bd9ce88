SELECT qid AS question_id, lower(trim(plain, ' ')) AS reply, count(*) AS occurrences,
    sum(count(*)) OVER (PARTITION BY qid)::BIGINT AS replies
FROM leaves
WHERE completed_date IS NOT NULL AND leaf.response_type = 'text' AND qid != ''
    AND value_type = 'VARCHAR' AND reply != ''
GROUP BY qid, reply QUALIFY occurrences * 40 >= replies
