"""Batch inference with saved neural networks, and Grad-CAM explanations of their predictions.

A network is stored as one row per layer. Its ``image`` branch takes a preprocessed standard image,
its ``tabular`` branch a scaled vector, and its ``head`` their concatenated outputs, image first.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from skysift.errors import ModelError
from skysift.functions.arrays import extend_schema, map_batches, to_matrix
from skysift.functions.layers import Layer, backpropagate, forward_pass
from skysift.operators.alignment import join_objects
from skysift.operators.execution import collect_bounded, create_local_table
from skysift.operators.images import prepare_standard_batch
from skysift.operators.metrics import predicted_class
from skysift.schemas import CLASSES, FEATURES, IMAGE_SHAPE, TABLE_SCHEMAS

# Together these limit the size of the model collected to the driver and sent to the tasks.
MAX_LAYERS = 64
MAX_LAYER_WEIGHTS = 1 << 22

BRANCHES = ("image", "tabular", "head")

# These batch sizes keep the output of every layer within the CPU cache.
_IMAGES_AT_ONCE, _VECTORS_AT_ONCE = 8, 512

Shape = tuple[int, ...]
Trace = list[np.ndarray]


@dataclass(frozen=True, eq=False)
class Network:
    """A neural network, represented by the ordered layers of each branch."""

    image: tuple[Layer, ...]
    tabular: tuple[Layer, ...]
    head: tuple[Layer, ...]

    def __eq__(self, other: object) -> bool:
        """Return whether both networks have the same layers and weights."""
        return isinstance(other, Network) and self._contents() == other._contents()

    def _contents(self) -> list[tuple]:
        return [
            (branch, kind, weights.tobytes(), bias.tobytes())
            for branch in BRANCHES
            for kind, weights, bias in getattr(self, branch)
        ]

    def run(
        self, images: np.ndarray | None, scaled: np.ndarray | None
    ) -> tuple[Trace, Trace]:
        """Run a forward pass and return the activations of the image branch and the head.

        The head's last activation holds the class probabilities.
        """
        image_trace = [] if images is None else forward_pass(self.image, images)
        tabular_trace = [] if scaled is None else forward_pass(self.tabular, scaled)
        outputs = [
            out.reshape(len(out), -1) for out in image_trace[-1:] + tabular_trace[-1:]
        ]
        return image_trace, forward_pass(self.head, np.hstack(outputs))


def load_network(
    layers_df: DataFrame,
    name: str,
    n_features: int = len(FEATURES),
    n_classes: int = len(CLASSES),
) -> Network:
    """Load a model from a layer table, raising :class:`ModelError` on any shape mismatch."""
    size_check = f"greatest(size(weights), size(bias)) <= {MAX_LAYER_WEIGHTS}"
    bounded_cols = {
        col: expr(f"if({size_check}, {col}, NULL)") for col in ("weights", "bias")
    }
    model_df = layers_df.filter(F.col("model_name") == name).withColumns(bounded_cols)
    rows = sorted(
        collect_bounded(model_df, "layers", MAX_LAYERS), key=lambda row: row.step_no
    )
    branch_rows = {
        branch: [row for row in rows if row.branch == branch] for branch in BRANCHES
    }
    if not branch_rows["head"] or sum(map(len, branch_rows.values())) < len(rows):
        raise ModelError(
            f"model '{name}' is absent, lacks a head or has an unknown branch"
        )
    image, image_shape = _build_branch(branch_rows["image"], IMAGE_SHAPE)
    tabular, tabular_shape = _build_branch(branch_rows["tabular"], (n_features,))
    n_head_inputs = math.prod(image_shape) * bool(image) + math.prod(
        tabular_shape
    ) * bool(tabular)
    head, output_shape = _build_branch(branch_rows["head"], (n_head_inputs,))
    if head[-1].kind != "softmax" or output_shape != (n_classes,):
        raise ModelError(f"model '{name}' does not end in {n_classes} probabilities")
    return Network(image, tabular, head)


def network_to_table(spark: SparkSession, network: Network, name: str) -> DataFrame:
    """Serialise the network to the layer table format read by :func:`load_network`."""
    rows, n_out = [], IMAGE_SHAPE[-1]
    for branch in BRANCHES:
        for step_no, (kind, weights, bias) in enumerate(getattr(network, branch), 1):
            n_in = len(weights) // (9 if kind == "conv" else 1) or n_out
            n_out = len(bias) or n_out
            arrays = weights.ravel().astype(np.float32), bias.astype(np.float32)
            rows.append(
                (len(rows) + 1, name, branch, step_no, kind, n_in, n_out, *arrays)
            )
    return create_local_table(spark, rows, TABLE_SCHEMAS["net_layers"])


def _build_branch(rows: Sequence[Row], shape: Shape) -> tuple[tuple[Layer, ...], Shape]:
    """Validate a branch against its input shape and return its layers and output shape."""
    layers = []
    for row in rows:
        kind, is_image = row.layer_kind, len(shape) == 3
        layer_name = f"{kind} layer {row.step_no} of {row.model_name}/{row.branch}"
        if row.weights is None:
            raise ModelError(f"{layer_name} has more than {MAX_LAYER_WEIGHTS} weights")
        if kind in ("dense", "softmax"):
            n_in = math.prod(shape)
            w_shape = (row.n_in, row.n_out)
            out_shape = (row.n_out,)
        elif kind == "norm":
            n_in = shape[-1]
            w_shape = shape[-1:]
            out_shape = shape
        elif kind == "conv" and is_image:
            n_in = shape[-1]
            w_shape = (9 * row.n_in, row.n_out)
            out_shape = (*shape[:2], row.n_out)
        elif kind == "pool" and is_image:
            n_in = shape[-1]
            w_shape = (0,)
            out_shape = (shape[0] // 2, shape[1] // 2, shape[2])
        else:
            raise ModelError(f"{layer_name} cannot take an input of shape {shape}")
        sizes = row.n_in, row.n_out, len(row.weights), len(row.bias)
        if (
            sizes != (n_in, out_shape[-1], math.prod(w_shape), w_shape[-1])
            or min(out_shape) < 1
        ):
            raise ModelError(f"{layer_name} does not fit an input of shape {shape}")
        weights = np.array(row.weights, float).reshape(w_shape)
        bias = np.array(row.bias, float)
        if not (np.isfinite(weights).all() and np.isfinite(bias).all()):
            raise ModelError(f"{layer_name} holds values that are not finite")
        layers.append(Layer(kind, weights, bias))
        shape = out_shape
    return tuple(layers), shape


def predict(
    df: DataFrame,
    network: Network,
    classes: Sequence[str] = CLASSES,
    objects: DataFrame | None = None,
) -> DataFrame:
    """Score each row, replacing the network's input columns with ``probs`` and ``y_pred``.

    The input is the ``scaled`` vector or raw ``pixels`` of the standard shape; images with
    non-finite pixels are skipped. For a network that takes both, ``df`` holds the images and
    ``objects`` holds ``scaled`` for each unique ``objid``.
    """

    def get_probabilities(_: Trace, head_trace: Trace) -> dict:
        return {"probs": head_trace[-1]}

    scored_df = _map_traces(
        df,
        objects,
        network,
        len(network.image),
        get_probabilities,
        "probs array<double>",
    )
    return scored_df.withColumn("y_pred", predicted_class(classes))


def expand_probabilities(
    scored_df: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Replace ``probs`` with one ``p_<class>`` column per class, placed before ``y_pred``."""
    prob_cols = [
        F.col("probs")[i].alias(f"p_{name.lower()}") for i, name in enumerate(classes)
    ]
    return scored_df.select(
        *scored_df.drop("probs", "y_pred").columns, *prob_cols, "y_pred"
    )


def activation_maps(
    images_df: DataFrame,
    network: Network,
    classes: Sequence[str] = CLASSES,
    objects: DataFrame | None = None,
    target: str | None = None,
) -> DataFrame:
    """Score images like :func:`predict` and add a Grad-CAM ``heatmap`` (Selvaraju et al., 2017).

    The heatmap weights the last convolution's channels by the mean gradient of the predicted
    class's probability, or of the ``target`` class's probability if one is given.
    """
    conv_depths = [
        depth for depth, layer in enumerate(network.image, 1) if layer.kind == "conv"
    ]
    if not conv_depths:
        raise ModelError("heat maps need a network with a convolution")
    if target not in (None, *classes):
        raise ModelError(f"'{target}' is not one of {list(classes)}")
    post_conv_layers = network.image[conv_depths[-1] :]

    def compute_grad_cam(image_trace: Trace, head_trace: Trace) -> dict:
        post_conv_trace = image_trace[-1 - len(post_conv_layers) :]
        probs = head_trace[-1]
        feature_maps = post_conv_trace[0]
        class_indices = (
            [classes.index(target)] * len(probs) if target else probs.argmax(axis=1)
        )
        grads = backpropagate(
            network.head, head_trace, np.eye(len(classes))[class_indices]
        )
        grads = grads[:, : image_trace[-1][0].size].reshape(image_trace[-1].shape)
        grads = backpropagate(post_conv_layers, post_conv_trace, grads)
        weights = grads.sum(axis=(1, 2), keepdims=True) / math.prod(
            feature_maps.shape[1:3]
        )
        cam = np.maximum((feature_maps * weights).sum(axis=3), 0)
        return {
            "probs": probs,
            "heatmap": cam / (cam.max(axis=(1, 2), keepdims=True) + 1e-8),
        }

    output_ddl = "probs array<double>, heatmap array<float>"
    df = _map_traces(
        images_df, objects, network, conv_depths[-1], compute_grad_cam, output_ddl
    )
    return df.withColumn("y_pred", predicted_class(classes))


def _map_traces(
    df: DataFrame,
    objects: DataFrame | None,
    network: Network,
    join_depth: int,
    postprocess: Callable[[Trace, Trace], dict],
    output_ddl: str,
) -> DataFrame:
    """Run batch inference; ``postprocess`` maps the activations to the ``output_ddl`` columns.

    Images pass through the first ``join_depth`` layers before the join with ``objects``, so
    Spark shuffles those layers' small output instead of the raw pixels.
    """
    provided = {"pixels", "scaled"} & {
        *df.columns,
        *([] if objects is None else objects.columns),
    }
    branches = {"pixels": network.image, "scaled": network.tabular}
    if provided != (required := {name for name, layers in branches.items() if layers}):
        raise ModelError(
            f"the network takes {sorted(required)}, but was given {sorted(provided)}"
        )
    encoded_shape = None
    if objects is not None:
        encoded_df, encoded_shape = _encode(df, network.image[:join_depth])
        df = join_objects(encoded_df, objects)
        network = replace(network, image=network.image[join_depth:])
    keep_cols = df.drop("pixels", "encoded", "scaled").columns

    def score_batch(batch: pa.RecordBatch):
        if encoded_shape:
            inputs = [(batch, to_matrix(batch["encoded"]).reshape(-1, *encoded_shape))]
        else:
            inputs = prepare_standard_batch(batch) if network.image else [(batch, None)]
        for rows, images in inputs:
            traces = network.run(
                images, to_matrix(rows["scaled"]) if network.tabular else None
            )
            yield {**{name: rows[name] for name in keep_cols}, **postprocess(*traces)}

    batch_size = _IMAGES_AT_ONCE if "pixels" in df.columns else _VECTORS_AT_ONCE
    return map_batches(
        df, score_batch, extend_schema(df, keep_cols, output_ddl), batch_size
    )


def _encode(images_df: DataFrame, layers: Sequence[Layer]) -> tuple[DataFrame, Shape]:
    """Replace raw ``pixels`` with ``encoded``, the flattened output of ``layers``.

    Also return the shape of that output before flattening.
    """
    keep_cols = images_df.drop("pixels").columns

    def encode_batch(batch: pa.RecordBatch):
        for rows, images in prepare_standard_batch(batch):
            yield {
                **{name: rows[name] for name in keep_cols},
                "encoded": forward_pass(layers, images)[-1],
            }

    schema = extend_schema(images_df, keep_cols, "encoded array<double>")
    shape = forward_pass(layers, np.zeros((1, *IMAGE_SHAPE)))[-1].shape[1:]
    return map_batches(images_df, encode_batch, schema, _IMAGES_AT_ONCE), shape
