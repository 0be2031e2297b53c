WITH c AS (SELECT *, coalesce(row_status = 'DELETE', false) AS del FROM book_changes
           WHERE book_id IS NOT NULL AND row_time IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY book_id, row_time ORDER BY del DESC, title DESC NULLS LAST,
        author DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) AS rn FROM c),
i AS (SELECT row_number() OVER () AS n, item, t, month FROM (
        SELECT unnest(books) AS item, make_timestamp(order_timestamp * 1000000) AS t,
               CAST(date_trunc('month', make_timestamp(order_timestamp * 1000000)) AS DATE) AS month FROM book_orders)),
last AS (SELECT i.n, max({'t': r.row_time, 'del': r.del, 'h': r.author IS NOT NULL, 'author': r.author}) AS s
         FROM i JOIN r ON r.rn = 1 AND r.book_id = i.item.book_id AND r.row_time <= i.t GROUP BY i.n)
SELECT CASE WHEN last.n IS NULL AND i.t IS NOT NULL THEN b.author
            WHEN NOT last.s.del THEN last.s.author END AS author, i.month AS order_month,
       CAST(sum(i.item.quantity) AS BIGINT) AS books_sold, sum(i.item.subtotal) AS sales_amount
FROM i LEFT JOIN last ON i.n = last.n LEFT JOIN catalog_books b ON b.book_id = i.item.book_id
GROUP BY ALL
