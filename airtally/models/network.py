"""NumPy implementation of the occupancy network, run by each task on a block of rows.

Parameters are stored in one flat vector, layer by layer: the weights (output-major), then the biases.
"""

import math
from collections.abc import Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Units per layer from input to output, number of hidden layers with dropout, and training defaults.
LAYER_SIZES = (11, 64, 32, 16, 1)
DROPOUT_LAYERS = 2
DROPOUT = 0.2
LEARNING_RATE = 0.001
BATCH_ROWS = 32
EPOCHS = 100

PARAMETER_COUNT = sum(
    (fan_in + 1) * fan_out for fan_in, fan_out in pairwise(LAYER_SIZES)
)

# Adam (Kingma and Ba, 2015).
_MOMENTUM_DECAY = 0.9
_VARIANCE_DECAY = 0.999
_EPSILON = 1e-7
_NEGLIGIBLE, _STEPS_TO_NEGLIGIBLE = 1e-280, 4000

# Small enough for a layer's activations to fit in the CPU cache.
_CHUNK_ROWS = 32 * BATCH_ROWS


class Network(NamedTuple):
    """Network parameters and input scaling statistics."""

    parameters: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return a prediction for each row of unscaled `features`."""
        *hidden_layers, (output_weights, output_bias) = _layers(self.parameters)
        predictions = np.empty(len(features))
        for start in range(0, len(features), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            activations = (features[chunk] - self.mean) / self.scale
            for weights, bias in hidden_layers:
                activations = activations @ weights.T
                activations += bias
                np.maximum(activations, 0, out=activations)
            predictions[chunk] = activations @ output_weights[0] + output_bias[0]
        return predictions


def initial_parameters(seed: int, mean_label: float) -> np.ndarray:
    """Return Glorot uniform weights (Glorot and Bengio, 2010), with the output bias set to the mean label."""
    rng = np.random.default_rng(seed)
    parameters = np.zeros(PARAMETER_COUNT)
    for weights, _ in _layers(parameters):
        limit = math.sqrt(6 / sum(weights.shape))
        weights[:] = rng.uniform(-limit, limit, weights.shape)
    parameters[-1] = mean_label
    return parameters


class Learner:
    """Training state of one network. `state` holds the parameters, then Adam's first and second moments."""

    def __init__(self, state: np.ndarray, steps: float = 0):
        self.state, self.steps = state, steps
        self.parameters = state[:PARAMETER_COUNT]
        self.gradient = np.empty(PARAMETER_COUNT)

    @classmethod
    def starting_from(cls, parameters: np.ndarray) -> "Learner":
        """Create a learner from `parameters` with fresh optimizer state."""
        return cls(np.concatenate([parameters, np.zeros(2 * PARAMETER_COUNT)]))

    def train_epoch(
        self,
        examples: np.ndarray,
        learning_rate: float,
        dropout: float,
        rng: np.random.Generator,
    ) -> float:
        """Train for one epoch on rows of scaled features and a label, and return the MSE."""
        trainer = CohortTrainer([TrainingSpec(self, examples, learning_rate, dropout)])
        (loss,) = trainer.train_epoch([rng])
        self.steps, self.state[:] = trainer.progress(0)
        self.gradient[:] = trainer.learner.gradient[0]
        return loss

    def backpropagate(self, batch: np.ndarray, masks: list[np.ndarray]) -> float:
        """Store the gradient of the batch MSE in `gradient` and return the sum of squared errors.

        The dropout `masks` hold 0 for dropped units and a single shared scale factor for all others.
        """
        dropout_scale = max([1, *(mask.max() for mask in masks)])
        stack = _NetworkStack(
            self.state.reshape(3, 1, -1).take(_stacked_order(), -1),
            np.array([dropout_scale]),
            len(batch),
        )
        keep_masks = [
            np.pad(mask > 0, [(0, 0), (0, 1)], constant_values=True) for mask in masks
        ]
        scaled_batch = _scale_examples(batch, dropout_scale)[None]
        errors = np.empty((1, len(batch), 1))
        stack.backpropagate(scaled_batch, keep_masks, 2 / len(batch), errors)
        self.gradient[:] = stack.gradient[0]
        return np.square(errors).sum()


class _NetworkStack:
    """Independent networks stacked so that their training steps share vectorized NumPy calls.

    With matrices this small, array passes cost more than matmuls, so each step makes few passes, all in place.
    Biases are stored as the weights of an extra constant unit. ReLU commutes with positive scaling, so the
    inverted dropout factors (`dropout_scales`) are folded into the inputs and bias units up front.

    `state` has shape (3, networks, parameters) in `_stacked_order`. Gradients are pre-scaled for the momentum update.
    """

    def __init__(
        self, state: np.ndarray, dropout_scales: np.ndarray, rows: int = BATCH_ROWS
    ):
        self._parameters, self._momentum, self._variance = state
        self._gradient, self._spare = np.empty((2, *self._parameters.shape))
        self._weights, self._slopes = _stacked_layers(
            self._parameters
        ), _stacked_layers(self._gradient)
        self._hidden = [
            np.ones((len(dropout_scales), rows, units + 1))
            for units in LAYER_SIZES[1:-1]
        ]
        for layer, activations in enumerate(self._hidden[:DROPOUT_LAYERS], 1):
            activations *= dropout_scales[:, None, None] ** (DROPOUT_LAYERS - layer)
        self._active = [
            np.empty(activations.shape, bool) for activations in self._hidden
        ]

    @property
    def gradient(self) -> np.ndarray:
        """The most recent gradient of each network, in flat parameter order."""
        return self._gradient[:, np.argsort(_stacked_order())] / (1 - _MOMENTUM_DECAY)

    def backpropagate(
        self,
        batch: np.ndarray,
        keep_masks: list[np.ndarray],
        sample_weights: float | np.ndarray,
        errors: np.ndarray,
    ) -> None:
        """Write the residuals of a `_scale_examples` batch to `errors` and compute the sample-weighted gradients."""
        inputs = batch[..., :-1], *self._hidden
        for layer, (activations, active) in enumerate(zip(self._hidden, self._active)):
            np.matmul(inputs[layer], self._weights[layer], out=activations[..., :-1])
            np.greater(activations, 0, out=active)
            if layer < len(keep_masks):
                active &= keep_masks[layer]
            activations *= active.view(np.uint8)
        np.matmul(inputs[-1], self._weights[-1], out=errors)
        errors -= batch[..., -1:]
        delta = errors * sample_weights * (1 - _MOMENTUM_DECAY)
        for layer in reversed(range(len(inputs))):
            activations = inputs[layer]
            weights_t = self._weights[layer][:, :-1].mT
            np.matmul(activations.mT, delta, out=self._slopes[layer])
            if layer:
                # The activations are no longer needed, so reuse their buffer for their gradients.
                product = np.multiply if delta.shape[-1] == 1 else np.matmul
                delta = product(delta, weights_t, out=activations[..., :-1])
                activations *= self._active[layer - 1].view(np.uint8)

    def descend(self, step_sizes: np.ndarray) -> None:
        """Apply one Adam update to each network."""
        self._momentum *= _MOMENTUM_DECAY
        self._momentum += self._gradient
        buffer = np.square(self._gradient, out=self._spare)
        buffer *= (1 - _VARIANCE_DECAY) / (1 - _MOMENTUM_DECAY) ** 2
        self._variance *= _VARIANCE_DECAY
        self._variance += buffer
        np.sqrt(self._variance, out=buffer)
        buffer += _EPSILON
        np.divide(self._momentum, buffer, out=buffer)
        for update, step_size in zip(buffer, step_sizes.tolist()):
            update *= step_size
        self._parameters -= buffer


class TrainingSpec(NamedTuple):
    """Initial state, training examples (scaled features and a label) and hyperparameters of one network."""

    start: Learner
    examples: np.ndarray
    learning_rate: float
    dropout: float


class CohortTrainer:
    """Trains several networks together, with results identical to training each one separately.

    `specs` must be sorted by descending example count, so the networks with batches remaining form a prefix.
    """

    def __init__(self, specs: Sequence[TrainingSpec]):
        self._courses = specs
        self._sizes = np.array([len(spec.examples) for spec in specs])
        self._batches = -(-self._sizes // BATCH_ROWS)
        self._steps = np.array([spec.start.steps for spec in specs], np.float64)
        dropout_scales = np.array([1 / (1 - spec.dropout) for spec in specs])
        self._rows = [
            _scale_examples(spec.examples, scale)
            for spec, scale in zip(specs, dropout_scales)
        ]
        states = np.stack([spec.start.state.reshape(3, -1) for spec in specs], axis=1)
        state = self._state = states.take(_stacked_order(), -1)
        self._first = cache(
            lambda count: _NetworkStack(state[:, :count], dropout_scales[:count])
        )
        self.learner = self._first(len(specs))

    def progress(self, index: int) -> tuple[float, np.ndarray]:
        """Return the step count and flat state of the network at `index`."""
        state = np.empty((3, PARAMETER_COUNT))
        state[:, _stacked_order()] = self._state[:, index]
        return self._steps[index], state.ravel()

    def train_epoch(self, rngs: Sequence[np.random.Generator]) -> list[float]:
        """Train every network for one epoch and return the MSE of each."""
        permutations = [rng.permutation(size) for rng, size in zip(rngs, self._sizes)]
        samplers = list(map(_Draws, rngs))
        step_sizes = self._step_sizes()
        num_active = (
            (np.arange(len(step_sizes))[:, None] < self._batches).sum(axis=1).tolist()
        )
        moments = self._state[1:]
        squared_errors = np.zeros(len(permutations))
        for offset in range(0, self._sizes[0], _CHUNK_ROWS):
            chunk_indices = [
                perm[offset : offset + _CHUNK_ROWS]
                for perm in permutations
                if len(perm) > offset
            ]
            chunk, keep_masks, sample_weights = self._chunk(chunk_indices, samplers)
            errors = np.empty(sample_weights.shape)
            for step, start in enumerate(
                range(0, chunk.shape[1], BATCH_ROWS), offset // BATCH_ROWS
            ):
                stack, idx = (
                    self._first(num_active[step]),
                    np.s_[: num_active[step], start : start + BATCH_ROWS],
                )
                stack.backpropagate(
                    chunk[idx],
                    [mask[idx] for mask in keep_masks],
                    sample_weights[idx],
                    errors[idx],
                )
                stack.descend(step_sizes[step])
            for i, indices in enumerate(chunk_indices):
                squared_errors[i] += np.square(errors[i, : len(indices)]).sum()
            # Flush tiny moments to zero: those of inactive units decay into subnormals, which are slow on CPUs.
            if self._steps.max() + step >= _STEPS_TO_NEGLIGIBLE:
                moments[np.abs(moments) < _NEGLIGIBLE] = 0
        self._steps += self._batches
        if not np.isfinite(self._state).all():
            raise FloatingPointError(
                "The weights are no longer finite; a label or feature is too large."
            )
        return (squared_errors / self._sizes).tolist()

    def _step_sizes(self) -> np.ndarray:
        """Return Adam's bias-corrected learning rate per batch and network for the next epoch."""
        steps = self._steps + np.arange(1, self._batches[0] + 1)[:, None]
        correction1, correction2 = (
            1 - decay**steps for decay in (_MOMENTUM_DECAY, _VARIANCE_DECAY)
        )
        return (
            np.sqrt(correction2)
            / correction1
            * [spec.learning_rate for spec in self._courses]
        )

    def _chunk(
        self, chunk_indices: list[np.ndarray], samplers: Sequence["_Draws"]
    ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Return each network's rows at `chunk_indices`, with their dropout keep masks and sample weights.

        Partial batches are padded with zero-weight rows.
        """
        shape = (
            len(chunk_indices),
            math.ceil(len(chunk_indices[0]) / BATCH_ROWS) * BATCH_ROWS,
        )
        chunk = np.zeros((*shape, LAYER_SIZES[0] + 2))
        sample_weights = np.zeros((*shape, 1))
        keep_masks = [
            np.ones((*shape, units + 1), bool)
            for units in LAYER_SIZES[1 : 1 + DROPOUT_LAYERS]
        ]
        for i, (spec, indices) in enumerate(zip(self._courses, chunk_indices)):
            num_rows = len(indices)
            last_batch_size = (len(indices) - 1) % BATCH_ROWS + 1
            chunk[i, :num_rows] = self._rows[i].take(indices, axis=0)
            sample_weights[i, :num_rows] = 2 / BATCH_ROWS
            sample_weights[i, num_rows - last_batch_size : num_rows] = (
                2 / last_batch_size
            )
            for mask in keep_masks if spec.dropout else ():
                samplers[i].fill(mask[i, :num_rows, :-1], spec.dropout)
        return chunk, keep_masks, sample_weights


class _Draws:
    """Draws a generator's uniform float32 samples as their underlying 32-bit integers."""

    def __init__(self, rng: np.random.Generator):
        self._bits = rng.bit_generator
        state = rng.bit_generator.state
        self._unused = np.array([state["uinteger"]] * state["has_uint32"], np.uint32)

    def fill(self, mask: np.ndarray, threshold: float) -> None:
        """Set each element of `mask` to whether the next sample is >= `threshold`. `mask.size` must be even."""
        samples = np.concatenate(
            [self._unused, self._bits.random_raw(mask.size // 2).view(np.uint32)]
        )
        self._unused = samples[mask.size :].copy()
        int_threshold = math.ceil(float(np.float32(threshold)) * 2**24) << 8
        np.greater_equal(
            samples[: mask.size].reshape(mask.shape), int_threshold, out=mask
        )


def _scale_examples(examples: np.ndarray, dropout_scale: float) -> np.ndarray:
    """Insert a bias column before the label, then apply all layers' dropout scaling to the features and bias."""
    rows = np.column_stack([examples[:, :-1], np.ones(len(examples)), examples[:, -1]])
    rows[:, :-1] *= dropout_scale**DROPOUT_LAYERS
    return rows


def _stacked_order() -> np.ndarray:
    """Return the flat-vector indices of each layer's weights (input-major), followed by its biases."""
    layers = _layers(np.arange(PARAMETER_COUNT))
    return np.concatenate(
        [np.vstack([weights.T, bias]).ravel() for weights, bias in layers]
    )


def _stacked_layers(parameters: np.ndarray) -> list[np.ndarray]:
    """Return per-layer views, shaped (networks, inputs + 1, outputs), of vectors in `_stacked_order`."""
    offsets = np.cumsum(
        [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(LAYER_SIZES)]
    )
    layers = np.split(parameters, offsets[:-1], axis=1)
    return [
        layer.reshape(len(layer), -1, fan_out)
        for layer, fan_out in zip(layers, LAYER_SIZES[1:])
    ]


def _layers(parameters: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return views of each layer's weights (outputs, inputs) and biases, for one network or a stack."""
    layers = []
    for fan_in, fan_out in pairwise(LAYER_SIZES):
        weights = parameters[..., : fan_in * fan_out]
        rest = parameters[..., fan_in * fan_out :]
        layers.append(
            (weights.reshape(*weights.shape[:-1], fan_out, fan_in), rest[..., :fan_out])
        )
        parameters = rest[..., fan_out:]
    return layers
