-- The stored view: Computer Science books.
SELECT book_id, title, author, category, price FROM catalog_books WHERE category = 'Computer Science'
