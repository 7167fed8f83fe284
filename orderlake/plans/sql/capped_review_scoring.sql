SELECT * FROM {{capped}}
