SELECT day, intent, sum(asked)::BIGINT AS questions, sum(asked) / sum(sum(asked)) OVER (PARTITION BY day) AS share,
       first(text ORDER BY asked DESC, text) AS top_question, max(asked) AS top_count
FROM (SELECT asked_at::TIMESTAMP::DATE AS day, intent, text, count(*) AS asked FROM questions GROUP BY ALL)
GROUP BY day, intent
