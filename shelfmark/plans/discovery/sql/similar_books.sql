WITH fans AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS total
    FROM (SELECT DISTINCT book_id, user_id FROM current_reviews
          WHERE stars >= 4 AND book_id IS NOT NULL AND user_id IS NOT NULL)
), pairs AS (
    SELECT a.book_id, b.book_id AS similar_book_id, count(*) AS shared_fans,
           count(*) / (a.total + b.total - count(*)) AS jaccard
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.book_id != b.book_id
    GROUP BY a.book_id, b.book_id, a.total, b.total
)
SELECT book_id,
       row_number() OVER (PARTITION BY book_id ORDER BY jaccard DESC, shared_fans DESC, similar_book_id) AS rank,
       similar_book_id, shared_fans, jaccard
FROM pairs QUALIFY rank <= 10
