-- Course items with a subtotal above 40, per enrollment.
SELECT enroll_id, courses, list_filter(courses, lambda x: x.subtotal > 40) AS large_totals FROM enrollments
