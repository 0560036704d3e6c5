"""A generative model of voter outputs, conditioned on a text's latent label.

Voters that share words are correlated and must not be treated as independent evidence. Each voter
therefore depends on the label and on at most one other voter, following a forest of the strongest
dependencies (Chow and Liu, 1968). Fitting needs only one count per vote combination.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_STEPS = 200
TOLERANCE = 1e-6
# Smoothing pseudocount, in texts, that keeps probability estimates away from 0 and 1.
PRIOR_PSEUDOCOUNT = 2.0
# Two voters are dependent if one explains at least this fraction of the other's entropy. Weaker
# edges could act as a proxy for the label and make the model unidentifiable.
MIN_DEPENDENCE = 0.1


@dataclass(frozen=True)
class LabelModel:
    """Fitted class prior, voter rates and voter dependencies.

    ``rates[label, voter]`` is the probability of a toxic vote: the false positive rate for label 0
    and recall for label 1. ``given_parent[label, voter, vote]`` is that probability conditioned on
    the vote of ``parents[voter]``. A voter with no dependency is its own parent.
    """

    prior: float
    rates: np.ndarray
    parents: np.ndarray
    given_parent: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit by expectation maximization on rows of boolean ``votes``, weighted by ``counts``.

        ``labels`` is 1, 0, or NaN if unknown. Labelled rows get at least as much total weight as
        unlabelled rows, so the latent classes cannot drift to another trait the voters agree on.
        """
        is_labelled = ~np.isnan(labels)
        labelled_weight = max(
            1.0, counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1)
        )
        weights = counts * np.where(is_labelled, labelled_weight, 1.0)
        toxic_prob = np.where(is_labelled, labels, 1 - 0.5 ** votes.sum(axis=1))
        for _ in range(MAX_STEPS):
            model = cls._most_likely(
                votes, weights * np.stack([1 - toxic_prob, toxic_prob])
            )
            prev_prob = toxic_prob
            toxic_prob = np.where(is_labelled, labels, model.posterior(votes))
            if np.abs(toxic_prob - prev_prob).max(initial=0) < TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of ``votes``."""
        voters = np.arange(len(self.parents))
        vote_probs = self.given_parent[:, voters, votes[:, self.parents].astype(int)]
        clean_loglik, toxic_loglik = np.log(
            np.where(votes, vote_probs, 1 - vote_probs)
        ).sum(axis=2)
        return logistic(
            np.log(self.prior / (1 - self.prior)) + toxic_loglik - clean_loglik
        )

    @classmethod
    def _most_likely(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        """Run the M-step: estimate the model from votes weighted by ``weights[label, row]``."""
        one_hot = np.stack([~votes, votes], axis=2).astype(float)
        # Axes: joint[label, voter_i, voter_j, vote_i, vote_j]
        joint = np.einsum("yr,ria,rjb->yijab", weights, one_hot, one_hot, optimize=True)
        class_totals = weights.sum(axis=1)
        toxic_votes = weights @ votes
        marginal_rates = (toxic_votes.sum(axis=0) + 0.5) / (class_totals.sum() + 1)
        rates = (toxic_votes + PRIOR_PSEUDOCOUNT * marginal_rates) / (
            class_totals[:, None] + PRIOR_PSEUDOCOUNT
        )

        voters = np.arange(votes.shape[1])
        parents = _maximum_spanning_forest(_conditional_mutual_information(joint))
        parent_joint = joint[:, voters, parents]
        given_parent = (
            parent_joint[:, :, 1] + PRIOR_PSEUDOCOUNT * rates[..., None]
        ) / (parent_joint.sum(axis=2) + PRIOR_PSEUDOCOUNT)
        given_parent[:, parents == voters] = rates[:, parents == voters, None]
        return cls(
            (class_totals[1] + 0.01) / (class_totals.sum() + 1),
            rates,
            parents,
            given_parent,
        )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _conditional_mutual_information(joint: np.ndarray) -> np.ndarray:
    """Compute the unnormalized mutual information of each voter pair, conditioned on the label."""
    joint = joint + 1e-9
    independent_joint = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    independent_joint /= joint.sum(axis=(3, 4), keepdims=True)
    return (joint * np.log(joint / independent_joint)).sum(axis=(0, 3, 4))


def _maximum_spanning_forest(mutual_info: np.ndarray) -> np.ndarray:
    """Return each voter's parent in a maximum spanning tree with weak edges pruned."""
    parents = np.arange(len(mutual_info))
    entropy = mutual_info.diagonal()
    visited = parents == 0
    while not visited.all():
        frontier_weights = np.where(visited[:, None] & ~visited, mutual_info, -np.inf)
        parent, child = np.unravel_index(frontier_weights.argmax(), mutual_info.shape)
        visited[child] = True
        if (
            mutual_info[parent, child]
            >= MIN_DEPENDENCE * entropy[[parent, child]].min()
        ):
            parents[child] = parent
    return parents
