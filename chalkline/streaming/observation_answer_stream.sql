SELECT * FROM observation_answers
