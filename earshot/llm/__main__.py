from earshot.cli import main
from earshot.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
