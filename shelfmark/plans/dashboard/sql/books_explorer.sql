WITH matches AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS match_count
    FROM (SELECT *, unnest(['', '^the.*night|river|élvan']) AS term FROM shown_books)
    WHERE term = '' OR regexp_matches(title, term, 'i')
), entries AS (
    SELECT *, unnest(['Highest Rated', 'Most Reviews', 'Most Popular', 'Recent']) AS sort_by,
           unnest([average_rating, text_reviews_count, ratings_count, publication_year]) AS sort_value
    FROM matches
)
SELECT term, sort_by,
       row_number() OVER (PARTITION BY term, sort_by ORDER BY sort_value DESC NULLS LAST, book_id) AS rank,
       book_id, title, sort_value, match_count
FROM entries QUALIFY rank <= 20
