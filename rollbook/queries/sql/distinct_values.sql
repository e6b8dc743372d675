SELECT dimension, choice FROM choices
