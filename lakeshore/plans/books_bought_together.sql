WITH o AS (SELECT row_number() OVER () AS n, books FROM book_orders),
i AS (SELECT DISTINCT n, book.book_id FROM (SELECT n, unnest(books) AS book FROM o) WHERE book.book_id IS NOT NULL),
p AS (SELECT a.book_id, b.book_id AS companion_id, count(*) AS orders_together
      FROM i a JOIN i b ON a.n = b.n AND a.book_id <> b.book_id GROUP BY ALL),
s AS (SELECT book_id, count(*) AS orders FROM i GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY orders_together DESC, companion_id) AS rank FROM p)
SELECT book_id, rank, companion_id, orders_together, orders_together / orders AS share
FROM r JOIN s USING (book_id) WHERE rank <= 5
