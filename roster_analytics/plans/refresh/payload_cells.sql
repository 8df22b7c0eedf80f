-- The text nodes of each used cell. Of all entities, this decodes only those that the site writes.
-- uses: payload_elements
WITH places AS (
    SELECT *, unnest([0, 1, 2, 4, 5]) AS cell_no
    FROM payload_elements
    WHERE json_type(element) = 'ARRAY'
),
cells AS (
    SELECT fetch_id, row_no, cell_no, json_extract(element, '$[' || cell_no || ']') AS cell
    FROM places
),
tokens AS (
    SELECT
        * EXCLUDE (cell),
        regexp_extract_all(
            cell ->> '$',
            '(?is)<!--.*?-->|<script[^>]*>.+?</script>|<(?:="[^"]*"|=''[^'']*''|[^>])*>|[^<]+'
        ) AS tokens
    FROM cells
    WHERE json_type(cell) = 'VARCHAR'
)
SELECT
    * EXCLUDE (tokens),
    [
        CASE
            WHEN token LIKE '<!--%' THEN token[5:-4]
            WHEN token LIKE '<%' THEN regexp_extract(token, '(?s)>(.*)<', 1)
            ELSE token.replace('&nbsp;', chr(160)).replace('&eacute;', 'é')
                .replace('&#x27;', '''').replace('&quot;', '"').replace('&lt;', '<')
                .replace('&gt;', '>').replace('&amp;', '&')
        END
        FOR token IN tokens
        IF token NOT LIKE '<%' OR token LIKE '<!--%' OR token ILIKE '<script%</script>'
    ] AS nodes
FROM tokens
