"""Select image files from a listing and decode their content with a pluggable reader."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from proportia import study
from proportia.functions.text import is_visible_file, path_parts
from proportia.sources.image_headers import read_header
from proportia.sources.schemas import LANDMARKS_TYPE

_DECODED_IMAGE_SCHEMA = (
    "file_path string, decoded boolean, image_format string, width int, height int,"
    f" landmarks {LANDMARKS_TYPE}, error string"
)

# Face-mesh detector settings: one face per static image, iris landmarks included, and a confidence
# threshold low enough that almost no portrait is rejected.
FACE_MESH_SETTINGS = {
    "static_image_mode": True,
    "max_num_faces": 1,
    "refine_landmarks": True,
    "min_detection_confidence": 0.01,
}


class DecodedImage(NamedTuple):
    """A reader's result for one file. Landmarks are (x, y) normalized by width and height."""

    image_format: str
    width: int
    height: int
    landmarks: Sequence[tuple[float, float]] | None = None


Reader = Callable[[bytes], DecodedImage]
ReaderFactory = Callable[[], Reader]


def header_reader() -> Reader:
    """Create a reader that returns only format and size, with no codec or face detection."""
    return lambda content: DecodedImage(*read_header(content))


def face_mesh_reader() -> Reader:
    """Create a reader that runs the pretrained face-mesh model. Requires the `detector` extra."""
    import cv2
    import mediapipe

    model = mediapipe.solutions.face_mesh.FaceMesh(**FACE_MESH_SETTINGS)

    def read(content: bytes) -> DecodedImage:
        image_format = read_header(content)[0]
        pixels = cv2.imdecode(np.frombuffer(content, np.uint8), cv2.IMREAD_COLOR)
        if pixels is None:
            raise ValueError("the pixels cannot be decoded")
        faces = model.process(
            np.ascontiguousarray(pixels[..., ::-1])
        ).multi_face_landmarks
        landmarks = [(point.x, point.y) for point in faces[0].landmark] if faces else []
        return DecodedImage(image_format, pixels.shape[1], pixels.shape[0], landmarks)

    return read


def decode_images(files_df: DataFrame, reader_factory: ReaderFactory) -> DataFrame:
    """Apply a reader to each file's `content` and return one row per `file_path`.

    The factory is called once per task, so a model is loaded once for many files. If the reader
    raises, the file's row has `decoded` set to false and the exception in `error`. The binary
    content is dropped here so it is never shuffled.
    """
    schema = StructType.fromDDL(_DECODED_IMAGE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = reader_factory()
        for batch in batches:
            rows = [
                {"file_path": path.as_py(), **_try_decode(reader, content.as_py())}
                for path, content in zip(*batch.columns, strict=True)
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files_df.select("file_path", "content").mapInArrow(decode_batches, schema)


def _try_decode(reader: Reader, content: bytes) -> dict:
    try:
        image_format, width, height, landmarks = DecodedImage(*reader(content))
        return {
            "decoded": True,
            "image_format": str(image_format),
            "width": np.int32(width),
            "height": np.int32(height),
            "landmarks": (
                None
                if landmarks is None
                else [(float(x), float(y)) for x, y in landmarks]
            ),
        }
    except Exception as error:
        return {"decoded": False, "error": f"{type(error).__name__}: {error}"}


def select_images(
    files_df: DataFrame, extensions: Iterable[str] = study.IMAGE_EXTENSIONS
) -> DataFrame:
    """Filter a file listing to images and add `filename`, `stem` and `extension` columns."""
    return files_df.where(is_visible_file("file_path", extensions)).withColumns(
        path_parts("file_path")
    )
