WITH RECURSIVE descent (genre_id, root_genre_id, depth) AS (
    SELECT genre_id, genre_id, 0 FROM current_genres
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT genre_id FROM current_genres)
    UNION ALL
    SELECT child.genre_id, root_genre_id, depth + 1
    FROM descent JOIN current_genres child ON child.parent_id = descent.genre_id
)
SELECT genre_id, name, parent_id AS parent_genre_id, root_genre_id, depth
FROM current_genres LEFT JOIN descent USING (genre_id)
