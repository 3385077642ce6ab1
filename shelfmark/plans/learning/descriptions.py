"""Semantic search using embeddings trained on book descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, FloatType

from shelfmark.operators.neighbours import exact_neighbours
from shelfmark.operators.topics import MODEL_SCHEMA, TERM_BUCKETS, TextModel
from shelfmark.schemas import EMBEDDING_SIZE, STRING, struct_of
from shelfmark.sources.lake import LakeTable
from shelfmark.sources.published import PublishedTables

_MODEL = LakeTable("model", MODEL_SCHEMA)
_BOOK_VECTORS = LakeTable(
    "book_vectors",
    struct_of(book_id=STRING, embedding=ArrayType(FloatType())),
    key="book_id",
)


class DescriptionIndex:
    """A text model and its book description embeddings, persisted under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self._stored = PublishedTables(spark, root)

    def learn(self, books: DataFrame, buckets: int = TERM_BUCKETS) -> None:
        """Train a new model on ``books`` and overwrite the index with their embeddings."""
        model, embeddings = TextModel.learn(
            books, "book_id", "description", EMBEDDING_SIZE, buckets=buckets
        )
        self._stored.write(_MODEL, model.to_rows(self._stored.spark))
        self._stored.write(_BOOK_VECTORS, embeddings)
        self._stored.notes["buckets"] = buckets
        self._stored.commit()

    def add(self, books: DataFrame) -> None:
        """Upsert embeddings for new or changed books using the stored model. Other books are unaffected."""
        self._stored.update(
            _BOOK_VECTORS,
            self._model().embed(books, "book_id", "description"),
            keys=books,
        )
        self._stored.commit()

    def vectors(self) -> DataFrame:
        return self._stored.read(_BOOK_VECTORS)

    def search(self, searches: DataFrame, k: int = 10) -> DataFrame:
        """Return the ``k`` books nearest to each ``search_id``'s ``term``.

        A term with only out-of-vocabulary words returns no results.
        """
        queries = self._model().embed(searches, "search_id", "term")
        neighbours = exact_neighbours(
            queries.toDF("id", "vector"), self.vectors().toDF("id", "vector"), k
        )
        return neighbours.selectExpr(
            "id AS search_id", "rank", "neighbour AS book_id", "cosine"
        )

    def _model(self) -> TextModel:
        if "buckets" not in self._stored.notes:
            raise FileNotFoundError("no text model has been stored under this root")
        return TextModel.from_rows(
            self._stored.read(_MODEL), self._stored.notes["buckets"], EMBEDDING_SIZE
        )
