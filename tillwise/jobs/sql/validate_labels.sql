SELECT * FROM spelling_violations WHERE rule = 'label'
