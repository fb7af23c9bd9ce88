SELECT * FROM project_rows
