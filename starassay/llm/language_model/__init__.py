"""An n-gram language model with Katz backoff, trained on a corpus and used to score texts.

See Katz, "Estimation of Probabilities from Sparse Data for the Language Model Component of a Speech
Recognizer" (1987), and Brants et al., "Large Language Models in Machine Translation" (2007), for
sharding n-grams by their last words.
"""
