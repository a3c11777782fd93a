SELECT task, slide_id, case_id, y FROM classed WHERE source IN ('north', 'harbor', 'ridge')
