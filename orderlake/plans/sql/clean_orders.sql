SELECT * FROM {{silver}}
