-- include: cleaned_samples
