-- Quantity bought per customer of each of the twelve top books.
WITH e AS (
  SELECT o.customer_id, o.book.book_id AS bid, o.book.quantity AS q
  FROM (SELECT customer_id, unnest(books) AS book FROM book_orders) o
  JOIN catalog_books b ON o.book.book_id = b.book_id)
SELECT customer_id,
       CAST(sum(q) FILTER (WHERE bid = 'B01') AS BIGINT) AS B01,
       CAST(sum(q) FILTER (WHERE bid = 'B02') AS BIGINT) AS B02,
       CAST(sum(q) FILTER (WHERE bid = 'B03') AS BIGINT) AS B03,
       CAST(sum(q) FILTER (WHERE bid = 'B04') AS BIGINT) AS B04,
       CAST(sum(q) FILTER (WHERE bid = 'B05') AS BIGINT) AS B05,
       CAST(sum(q) FILTER (WHERE bid = 'B06') AS BIGINT) AS B06,
       CAST(sum(q) FILTER (WHERE bid = 'B07') AS BIGINT) AS B07,
       CAST(sum(q) FILTER (WHERE bid = 'B08') AS BIGINT) AS B08,
       CAST(sum(q) FILTER (WHERE bid = 'B09') AS BIGINT) AS B09,
       CAST(sum(q) FILTER (WHERE bid = 'B10') AS BIGINT) AS B10,
       CAST(sum(q) FILTER (WHERE bid = 'B11') AS BIGINT) AS B11,
       CAST(sum(q) FILTER (WHERE bid = 'B12') AS BIGINT) AS B12
FROM e GROUP BY customer_id
