SELECT count(*) AS n_lines FROM rating_lines
