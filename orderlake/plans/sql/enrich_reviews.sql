SELECT * FROM {{scored}}
