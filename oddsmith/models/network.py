"""A feed-forward network with ReLU activations and an L2 penalty, neither of which MLlib's perceptron supports."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np

from oddsmith.models.linear import log_loss, sigmoid
from oddsmith.operators.blocks import Block, RowBlocks

# Adam's decay rates for the first and second moments of the gradient (Kingma and Ba, 2015).
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999
PATIENCE = 10
BATCH_SIZE = 200
VALIDATION_FRACTION = 0.1


@dataclass(frozen=True)
class Network:
    """A feed-forward network stored as one weight matrix per layer, with the biases in the last row."""

    layers: list[np.ndarray]

    def activations(self, x: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return each layer's input, followed by the output margin."""
        layer_inputs = [x]
        for layer in self.layers[:-1]:
            layer_inputs.append(
                np.maximum(layer_inputs[-1] @ layer[:-1] + layer[-1], 0)
            )
        return [
            *layer_inputs,
            layer_inputs[-1] @ self.layers[-1][:-1, 0] + self.layers[-1][-1, 0],
        ]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.activations(x)[-1])

    def backpropagate(self, block: Block) -> tuple[int, float, list[np.ndarray]]:
        """Return a block's row count, its total log loss, and the gradient of that loss for each layer."""
        *layer_inputs, margin = self.activations(block.x)
        loss, margin_grad, _ = log_loss(margin, block.y)
        delta, gradients = margin_grad[:, None], []
        for layer, layer_input in zip(reversed(self.layers), reversed(layer_inputs)):
            gradients.insert(0, np.vstack([layer_input.T @ delta, delta.sum(axis=0)]))
            delta = (delta @ layer[:-1].T) * (layer_input > 0)
        return len(block.y), loss.sum(), gradients


def fit_network(
    blocks: RowBlocks,
    hidden: Sequence[int] = (50, 50),
    l2: float = 0.01,
    max_epochs: int = 300,
    rate: float = 0.003,
    tolerance: float = 1e-4,
    seed: int = 0,
) -> Network:
    """Train with Adam on 200-row mini-batches, minimising total log loss plus ``l2`` times half the squared weights.

    In each epoch, every task trains on its own rows from the same initial state, and the results are averaged
    (McDonald et al., 2010). 10% of the rows, sampled by key, are held out for validation. Training stops early after
    ten consecutive epochs fail to lower the mean validation loss by ``tolerance``, and the best network is returned.
    """
    rng = np.random.default_rng(seed)
    layers = [
        np.vstack(
            [
                rng.normal(0, np.sqrt(2 / (fan_in + fan_out)), (fan_in, fan_out)),
                np.zeros(fan_out),
            ]
        )
        for fan_in, fan_out in pairwise([blocks.width, *hidden, 1])
    ]
    # Each layer's state stacks its weights with Adam's first and second moment estimates.
    state, steps = [np.stack([layer, 0 * layer, 0 * layer]) for layer in layers], 0.0
    salt = int(rng.integers(2**63))
    best = (np.inf, 0, Network(layers))
    for epoch in range(max_epochs):
        train_epoch = partial(
            _train_local_epoch, state, steps, l2, rate, salt, int(rng.integers(2**63))
        )
        num_val_rows, val_loss, num_train_rows, weighted_steps, weighted_state = (
            blocks.total_by_task(train_epoch)
        )
        if not num_val_rows or not num_train_rows:
            raise ValueError(
                "a network needs enough rows, with keys, to set a tenth of them aside"
            )
        if val_loss / num_val_rows < best[0] - tolerance:
            best = (
                val_loss / num_val_rows,
                epoch,
                Network([layer_state[0] for layer_state in state]),
            )
        elif epoch - best[1] >= PATIENCE:
            break
        state, steps = [
            layer_state / num_train_rows for layer_state in weighted_state
        ], weighted_steps / num_train_rows
    return best[2]


def _train_local_epoch(
    start: list[np.ndarray],
    steps: float,
    l2: float,
    rate: float,
    salt: int,
    shuffle: int,
    blocks: Iterator[Block],
) -> Iterator[tuple]:
    """Train for one epoch on a task's blocks.

    Yields the validation row count, the total validation loss before training, the training row count,
    and the step count and state, both weighted by the training row count for averaging.
    """
    state, num_val_rows, val_loss, num_train_rows = (
        [layer_state.copy() for layer_state in start],
        0,
        0.0,
        0,
    )
    initial_network = Network([layer_state[0] for layer_state in start])
    network = Network([layer_state[0] for layer_state in state])
    for block in blocks:
        val_mask = block.uniform(salt) < VALIDATION_FRACTION
        val_loss += log_loss(
            initial_network.activations(block.x[val_mask])[-1], block.y[val_mask]
        )[0].sum()
        train_indices = np.flatnonzero(~val_mask)[
            np.argsort(block.uniform(shuffle)[~val_mask])
        ]
        num_val_rows, num_train_rows = (
            num_val_rows + val_mask.sum(),
            num_train_rows + len(train_indices),
        )
        for offset in range(0, len(train_indices), BATCH_SIZE):
            batch = train_indices[offset : offset + BATCH_SIZE]
            steps = steps + 1
            _, _, gradients = network.backpropagate(
                block._replace(x=block.x[batch], y=block.y[batch])
            )
            for (layer, first_moment, second_moment), gradient in zip(state, gradients):
                gradient[:-1] += l2 * layer[:-1]
                first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
                second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
                layer -= (
                    rate
                    * first_moment
                    / (1 - MEAN_DECAY**steps)
                    / (np.sqrt(second_moment / (1 - SQUARE_DECAY**steps)) + 1e-8)
                )
    yield num_val_rows, val_loss, num_train_rows, num_train_rows * steps, [
        num_train_rows * layer_state for layer_state in state
    ]
