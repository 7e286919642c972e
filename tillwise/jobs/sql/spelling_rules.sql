-- What a whole value must look like under each spelling rule.
SELECT *
FROM (VALUES
    ('name', '[A-ZА-ЯЁ][a-zа-яё\- ]*'),
    ('email', '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'),
    ('phone', '\+7[0-9]{10}'),
    ('label', '[А-Яа-яЁё[:space:]!-&(-~]*')
) AS rules (rule, pattern)
