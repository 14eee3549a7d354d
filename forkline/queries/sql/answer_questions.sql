SELECT * FROM question_answers
