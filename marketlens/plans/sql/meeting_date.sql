-- Meeting date and year from each page title naming a month.
WITH t AS (SELECT url, trim(regexp_extract(html, '(?is)<title[^>]*>(.*?)</title>', 1)) AS title FROM policy_pages),
w AS (SELECT url, title, string_split_regex(trim(title), '\s+') AS words FROM t)
SELECT url, title,
       CASE WHEN regexp_matches(title, 'January|February|March|April|May|June|July|August|September|October|November|December')
            THEN array_to_string(words[greatest(len(words) - 2, 1):], ' ') END AS date,
       CASE WHEN regexp_matches(title, 'January|February|March|April|May|June|July|August|September|October|November|December')
            THEN words[len(words)] END AS year
FROM w
