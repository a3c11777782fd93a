SELECT task, case_id, n_slides, y_max, y_majority FROM case_votes
