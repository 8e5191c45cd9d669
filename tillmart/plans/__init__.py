"""The warehouse models as lazy DataFrame plans: staging, intermediate and marts."""
