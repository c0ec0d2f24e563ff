"""Process the nested train documents, which contain fields that the landing schema omits."""
