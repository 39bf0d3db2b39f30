WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang),
windows AS (SELECT lang, unnest([words[i:i + 3] FOR i IN range(1, len(words) + 1)]) AS words FROM split),
occurrences AS (SELECT lang, unnest([words[1:k] FOR k IN range(1, len(words) + 1)]) AS words FROM windows),
frequent AS (SELECT lang, words, count(*) AS a FROM occurrences GROUP BY ALL HAVING count(*) >= 30),
cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM frequent),
scored AS (
  SELECT c.lang, c.words, c.a, head.a AS l, tail.a AS r,
    (2000000 * c.a::HUGEINT // (head.a + tail.a))::BIGINT AS score
  FROM cuts c
  JOIN frequent head ON head.lang = c.lang AND head.words = c.words[1:k]
  JOIN frequent tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1),
inside AS (
  SELECT lang, a, unnest([words[i:i + k - 1] FOR i IN range(1, len(words) - k + 2)]) AS words FROM cuts),
standing AS (
  SELECT *, array_to_string(words, ' ') AS phrase FROM scored s
  WHERE NOT EXISTS (FROM inside i WHERE i.lang = s.lang AND i.words = s.words AND 100 * i.a >= 80 * s.a))
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
  phrase, a, l, r, n, score
FROM standing JOIN totals USING (lang)
QUALIFY rank <= 2000
