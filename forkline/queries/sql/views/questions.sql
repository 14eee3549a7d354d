-- Each question once, with its intent.
SELECT DISTINCT *, folded(question) AS text,
       CASE WHEN contains(text, 'best') THEN 'best' WHEN contains(text, 'cheap') THEN 'cheap'
            WHEN contains(text, 'city') THEN 'city' WHEN contains(text, 'popular') THEN 'popular' ELSE 'none' END AS intent
FROM chat_questions
WHERE question <> ''
