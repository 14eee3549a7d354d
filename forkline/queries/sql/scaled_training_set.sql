WITH labelled AS (
    SELECT restaurant_id, number_in(aggregate_rating) AS label, number_in(l.votes) AS votes, number_in(no_commas) AS cost
    FROM (SELECT *, replace(average_cost_for_two, ',', '') AS no_commas FROM listings) l
)
SELECT *, coalesce(votes / nullif(stddev_samp(votes) OVER (), 0), 0) AS scaled_votes,
       coalesce(cost / nullif(stddev_samp(cost) OVER (), 0), 0) AS scaled_cost
FROM labelled
WHERE label IS NOT NULL AND votes IS NOT NULL AND cost IS NOT NULL
