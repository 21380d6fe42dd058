WITH sessions AS {{latest_changes}}
SELECT * FROM {{stacked_marts}}
