"""Toxicity scoring with weak supervision (Ratner et al., NeurIPS 2016).

``voters`` are cheap, noisy labelling functions, either predefined or derived from labelled
examples by ``mining``. ``label_model`` estimates their accuracy from their agreement across the
corpus, and ``classifier`` is trained on the resulting probabilistic labels.
"""
