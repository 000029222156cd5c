"""Matrix factorization models for a rating matrix.

``svd``, ``nmf``, ``observed_nmf``, ``descent`` and ``observed`` each define an update rule and a
stopping criterion. ``alternating`` applies the rule in ``half_steps`` to matrix ``blocks``, which
``layout`` partitions and ``resident`` keeps in place. ``lanczos`` runs its own iteration over those
blocks, and ``peaks`` searches the vectors cached during training.

``gradient``, ``refresh`` and ``leverage`` are standalone and use plain joins on stored vectors.
"""
