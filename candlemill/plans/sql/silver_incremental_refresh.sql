SELECT * EXCLUDE (scope) FROM cleaned WHERE scope = 'study with feed'
