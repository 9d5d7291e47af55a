"""Student data analyses, each implemented as a DataFrame transformation."""
