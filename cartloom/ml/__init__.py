"""Training and evaluation of the model that predicts a user's favourite category."""
