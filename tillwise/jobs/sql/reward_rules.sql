-- The sets of reward rules that the jobs use by default.
SELECT *
FROM (VALUES ('standard', 3, 70, 30), ('period', 4, 61, 25), ('visits', 1500, 99, 15), ('strict', 1, 50, 10))
    AS sets (rules, churn_limit, share_limit, margin_share)
