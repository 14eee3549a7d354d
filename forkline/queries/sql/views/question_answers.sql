-- The assistant's answer to each question.
SELECT question_id, intent,
       CASE intent
           WHEN 'best' THEN (SELECT name FROM restaurants ORDER BY rating DESC, restaurant_id LIMIT 1)
           WHEN 'cheap' THEN (SELECT name FROM restaurants ORDER BY cost, restaurant_id LIMIT 1)
           WHEN 'city' THEN (SELECT city FROM restaurants GROUP BY city ORDER BY round(avg(rating), 9) DESC, city LIMIT 1)
           WHEN 'popular' THEN (SELECT name FROM restaurants ORDER BY votes DESC, restaurant_id LIMIT 1)
           ELSE 'Try: best / cheap / popular'
       END AS answer
FROM questions
