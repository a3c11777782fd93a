SELECT patch_id, slide_id, grid, 100 * average_rank / n_scores AS percentile FROM ranked_scores
