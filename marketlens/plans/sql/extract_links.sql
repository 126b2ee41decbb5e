-- Minutes links of every page, made absolute.
WITH a AS (
  SELECT url AS page_url, unnest(regexp_extract_all(html, '<[aA]\s[^>]*?[hH][rR][eE][fF]="([^"]*)"', 1)) AS x FROM policy_pages
), m AS (SELECT page_url, x, row_number() OVER () AS o FROM a WHERE contains(x, 'monetarypolicy/fomcminutes'))
SELECT page_url, (row_number() OVER (PARTITION BY page_url ORDER BY o) - 1)::INT AS pos,
       CASE WHEN starts_with(x, 'https') THEN x ELSE regexp_extract(page_url, '^([A-Za-z][A-Za-z0-9+.\-]*://[^/]*)', 1) || x END AS link
FROM m
