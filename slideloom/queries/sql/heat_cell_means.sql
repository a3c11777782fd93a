SELECT slide_id, (ceil(x / 32) + dx)::INT AS cell_x, (ceil(y / 32) + dy)::INT AS cell_y,
       count(*) AS n_patches, avg(average_rank / n_scores) AS heat
FROM ranked_scores, range(8) across(dx), range(8) down(dy)
WHERE grid = 'dense'
GROUP BY ALL
